"""Named jobs over a warehouse folder and their command-line entry points."""
