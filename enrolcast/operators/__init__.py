"""operators of enrolcast."""
