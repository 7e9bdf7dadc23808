"""Order fulfilment: sellers, delivery milestones, backlog, lead times and on-time delivery."""
