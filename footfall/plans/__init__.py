"""Jobs: the batch pipeline, stored-table maintenance and one entry per query."""
