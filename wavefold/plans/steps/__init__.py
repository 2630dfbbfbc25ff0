"""Individual pipeline steps, run in isolation on the full waves to inspect each step's effect."""
