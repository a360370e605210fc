"""Business models: staging, unification, marts, reports, audits and measures."""
