"""Readers and writers: the daily archive, stored result cells, SequenceFiles."""
