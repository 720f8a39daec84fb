"""Data sources: topics, exported files, stored tables and their streaming replays."""
