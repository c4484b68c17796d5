"""plans of enrolcast."""
