"""Sources and sinks: file-based and keyed-store tables, campaign lists and the share-count service."""
