"""Jobs that write: raw store, typed files, warehouse tables, loads and merges."""
