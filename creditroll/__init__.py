"""Load a denormalised film feed into a relational catalogue and analyse it with Spark."""
