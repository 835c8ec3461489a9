"""Tables that follow the landed feed as a stream."""
