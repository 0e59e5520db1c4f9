"""Sources and sinks: tables, raw records, listings and exports."""
