"""Sources and sinks: tables by path, landing folders, the raw and staging zones."""
