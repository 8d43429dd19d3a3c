"""Query plans: facts, marts, reports and the other warehouse jobs."""
