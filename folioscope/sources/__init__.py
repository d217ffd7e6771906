"""Sources and sinks: raw tables, delimited files, stage tables, workspaces."""
