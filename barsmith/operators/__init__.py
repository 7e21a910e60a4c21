"""DataFrame -> DataFrame operators over bars, signals, fills and replies."""
