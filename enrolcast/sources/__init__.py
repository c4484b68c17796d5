"""sources of enrolcast."""
