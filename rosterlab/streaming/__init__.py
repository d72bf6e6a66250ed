"""Weekly scores as a stream feeding live season tables."""
