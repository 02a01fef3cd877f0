"""Published warehouse outputs: the staging view, marts, summaries and reports."""
