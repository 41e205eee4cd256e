"""Cart, order, payment and refund facts built from change data capture (CDC) events."""
