"""Analytics beyond reporting: policy linkage, predictive models and segmentation."""
