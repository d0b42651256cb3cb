"""The data work: assignment, metrics, fair updates, Lloyd, frequencies, sketches."""
