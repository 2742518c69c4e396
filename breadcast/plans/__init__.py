"""Multi-stage plans: model training with the weekly parameter search, and the
restartable end-to-end forecast."""
