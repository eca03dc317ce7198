import sys

from scorewarden.cli import main

sys.exit(main())
