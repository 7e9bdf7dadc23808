"""Models trained on mart data: demand forecasting, cost imputation, card declines, segmentation and recommendations."""
