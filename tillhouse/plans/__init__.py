"""End-to-end jobs for a scheduler: seeding shop data, running the daily pipeline and building the models."""
