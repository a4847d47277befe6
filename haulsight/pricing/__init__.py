"""Lane distances, promised delivery dates and rate card pricing, plus audits of orders against them."""
