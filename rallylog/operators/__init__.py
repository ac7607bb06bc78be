"""Generic DataFrame operators for ordered logs of JSON documents, with no tennis-specific logic."""
