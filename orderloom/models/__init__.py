"""Models trained on the star schema. Both training and scoring run on the cluster."""
