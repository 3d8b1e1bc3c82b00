"""Jobs that move data from the raw archive through the final layer to the serving table."""
