-- The elevated slots.
SELECT * EXCLUDE (elevated) FROM gauge_baselines WHERE elevated
