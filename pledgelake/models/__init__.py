"""Models fitted to the pricing mart and to the raw forms."""
