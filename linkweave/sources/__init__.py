"""Sources and sinks: typed tables, dump text, key/value lines and written outputs."""
