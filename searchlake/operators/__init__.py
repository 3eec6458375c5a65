"""DataFrame operators: matching, keys, dimensions, history, facts, marts, reports, quality."""
