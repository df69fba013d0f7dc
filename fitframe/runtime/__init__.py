"""Session setup and Spark utilities shared by all operators."""
