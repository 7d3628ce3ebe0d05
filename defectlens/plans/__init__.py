"""Jobs: each reads the landed tables of a data folder, runs one report or
pipeline step, writes what the step must store, and returns a DataFrame."""
