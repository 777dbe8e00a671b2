from hypothesis import settings

# Disable deadlines: the first example has to load Arrow's kernels, and Spark competes for resources.
settings.register_profile("without_deadline", deadline=None)
settings.load_profile("without_deadline")
