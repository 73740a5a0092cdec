"""Models trained on posts to predict incident types, reinforcements, topics and volumes."""
