"""Models trained on the event table. Each can be fitted, saved, loaded and used for scoring."""
