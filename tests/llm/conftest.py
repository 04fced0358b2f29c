from hypothesis import HealthCheck, settings

# Spark competes with these tests for CPU, so per-example timing checks are unreliable.
settings.register_profile(
    "corpus", deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("corpus")
