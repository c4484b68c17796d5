"""streaming of enrolcast."""
