"""Tree ensembles and neural networks trained on Spark."""
