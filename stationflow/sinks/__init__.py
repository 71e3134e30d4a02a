"""Writers of the files planners and optimisation models read."""
