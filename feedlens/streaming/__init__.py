"""Reports kept current while records or landed pages arrive as a stream."""
