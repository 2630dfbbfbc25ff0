"""Jobs that write exports, stored tables and the full study output."""
