"""Load jobs and warehouse plans built from the operators."""
