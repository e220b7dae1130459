"""Models fitted on the feeds: team ratings, shooting styles and outcome probabilities."""
