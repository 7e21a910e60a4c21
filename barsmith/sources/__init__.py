"""Readers, writers and cleaners for the bot's tables and files."""
