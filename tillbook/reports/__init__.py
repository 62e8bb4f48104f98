"""Read-only analyses of deliveries, staging and Gold."""
