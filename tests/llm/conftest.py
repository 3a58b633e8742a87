from hypothesis import HealthCheck, settings

# Disable timing checks: Hypothesis shares CPU cores with Spark, so example timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
