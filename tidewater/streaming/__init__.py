"""Streaming jobs and the runner that starts, stops and resumes them."""
