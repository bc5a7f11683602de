"""Readers and writers: table folders, record versions, XML dumps, web pages,
text index interchange files and CSV title files."""
