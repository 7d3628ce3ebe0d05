"""Sources and sinks: landed tables, raw search pages, snapshot history, exports."""
