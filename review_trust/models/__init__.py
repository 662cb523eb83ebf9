"""Five-class text models that the sentiment operator runs inside its tasks."""
