"""DataFrame operators of the monitor: keys, labels, running counts, windows, points."""
