"""Sources and sinks: the store, inbox folders, PDF, JSON, databases and spreadsheets."""
