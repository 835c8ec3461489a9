"""Reading landed data and writing published outputs."""
