"""Reports over archived events: revenue, sessions, journeys, audiences and sketches."""
