import sys

from flowgauge.cli import main

sys.exit(main())
