"""Readers and writers for text files, stage directories, cell tables, versioned tables and saved models."""
