"""Hourly road-traffic features, classifiers, release gates and monitoring as Spark jobs."""
