"""K-means clustering of vessel movements: feature scaling, training, assignment and evaluation."""
