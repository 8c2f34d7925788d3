"""Data sources and sinks: the inbox, the source system and the warehouse."""
