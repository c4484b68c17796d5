"""functions of enrolcast."""
