from hypothesis import settings

# Use deterministic examples, no on-disk database, and no deadline (flaky on busy machines).
settings.register_profile("steady", derandomize=True, database=None, deadline=None)
settings.load_profile("steady")
