"""Sources and sinks: reading the warehouse tables with declared schemas,
writing delivery files byte-exactly, the delivery archive and progress marks."""
