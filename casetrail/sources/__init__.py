"""Readers and writers: feed tables, landing lines, layers, exports and serving loads."""
