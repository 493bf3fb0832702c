"""Readers for landing directories, archives, Avro files, catalog tables and topics."""
